-- over: cost_history
-- Per scenario: historical CPR over its filter, adjusted for complexity and enrolment pressure,
-- blended over its countries, then worked back from the patient volume (goal times the contribution
-- fraction, in double precision) to funnel counts and budget.
WITH s AS (
  SELECT *, patient_goal * (contribution_pct / 100.0::DOUBLE) AS volume,
         coalesce(list_sum(list_transform(sites, lambda x: coalesce(x.sites, 0))), 0) AS total_sites,
         CASE complexity WHEN 'Lowest' THEN -0.3 WHEN 'Low' THEN -0.2 WHEN 'Mid' THEN 0.0
                         WHEN 'High' THEN 0.25 WHEN 'Highest' THEN 1.0 ELSE 0.0 END AS adj
  FROM scenarios
),
hist AS (
  SELECT s.scenario_id, h.* FROM s JOIN cost_history h
    ON (s.therapy_area = 'All' OR h.therapy_area = s.therapy_area)
   AND (s.indication = 'All' OR h.indication = s.indication)
),
base AS (
  SELECT scenario_id, CAST(sum(costs) AS DOUBLE) / nullif(sum(referrals), 0) AS b FROM hist GROUP BY 1
),
means AS (
  SELECT scenario_id, country, avg(country_cpr) AS m FROM hist GROUP BY 1, 2
),
priced AS (
  SELECT s.*, coalesce(b.b, 0) AS base_cpr,
         CASE WHEN total_sites > 0 AND months > 0 THEN volume / (total_sites * months) ELSE 0 END AS rate
  FROM s LEFT JOIN base b USING (scenario_id)
),
cpr AS (
  SELECT *, base_cpr * (1 + adj) * (1 + least(greatest((rate - 0.01) * 2 / 9.99, 0), 2)) AS cpr FROM priced
),
countries AS (
  SELECT scenario_id, x.country AS country, sum(x.sites) AS sites_c
  FROM (SELECT scenario_id, unnest(sites) AS x FROM scenarios) GROUP BY 1, 2
),
mix AS (
  SELECT c.scenario_id, c.country, c.sites_c,
         CASE WHEN mc.m IS NOT NULL AND mu.m IS NOT NULL AND mu.m <> 0 THEN (mc.m - mu.m) / mu.m ELSE 0 END AS modifier
  FROM countries c
  LEFT JOIN means mc ON mc.scenario_id = c.scenario_id AND mc.country = c.country
  LEFT JOIN means mu ON mu.scenario_id = c.scenario_id AND mu.country = 'US'
),
final AS (
  SELECT p.*, CASE WHEN p.total_sites > 0
                   THEN (SELECT sum(p.cpr * (1 + m.modifier) * m.sites_c / p.total_sites) FROM mix m
                         WHERE m.scenario_id = p.scenario_id)
                   ELSE p.cpr END AS final_cpr,
         fov_pct / 100.0 AS f, consent_pct / 100.0 AS c, 1 - screen_fail_pct / 100.0 AS pp
  FROM cpr p
),
counts AS (
  SELECT *, CASE WHEN pp <> 0 AND f <> 0 AND c <> 0 THEN CAST(trunc(final_cpr / f / c / pp) AS BIGINT) END AS cost_per_patient
  FROM final
)
SELECT scenario_id, base_cpr, final_cpr,
       CASE WHEN pp <> 0 AND f <> 0 AND c <> 0 THEN CAST(trunc(volume / f / c / pp) AS BIGINT) END AS referrals,
       CASE WHEN pp <> 0 AND c <> 0 THEN CAST(trunc(volume / c / pp) AS BIGINT) END AS fovs,
       CASE WHEN pp <> 0 THEN CAST(trunc(volume / pp) AS BIGINT) END AS consents,
       CAST(trunc(volume) AS BIGINT) AS rands, cost_per_patient,
       CAST(trunc(volume * cost_per_patient) AS BIGINT) AS budget
FROM counts

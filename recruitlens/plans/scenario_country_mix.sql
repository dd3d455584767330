-- over: cost_history
-- Per scenario and listed country: cost modifier against the US, sites, patients and country CPR,
-- plus a 'Summary' row with the total sites, the whole volume and the blended CPR.
WITH s AS (
  SELECT *, patient_goal * contribution_pct / 100.0 AS volume,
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
  SELECT scenario_id, x.country AS country, CAST(sum(x.sites) AS BIGINT) AS sites_c
  FROM (SELECT scenario_id, unnest(sites) AS x FROM scenarios) GROUP BY 1, 2
),
mix AS (
  SELECT c.scenario_id, c.country, c.sites_c, p.volume, p.total_sites, p.cpr,
         CASE WHEN mc.m IS NOT NULL AND mu.m IS NOT NULL AND mu.m <> 0 THEN (mc.m - mu.m) / mu.m ELSE 0 END AS modifier
  FROM countries c JOIN cpr p USING (scenario_id)
  LEFT JOIN means mc ON mc.scenario_id = c.scenario_id AND mc.country = c.country
  LEFT JOIN means mu ON mu.scenario_id = c.scenario_id AND mu.country = 'US'
)
SELECT scenario_id, country, modifier, sites_c AS sites, volume * sites_c / total_sites AS patients,
       cpr * (1 + modifier) AS country_cpr
FROM mix
UNION ALL
SELECT p.scenario_id, 'Summary', NULL, CAST(p.total_sites AS BIGINT), p.volume,
       CASE WHEN p.total_sites > 0 THEN (SELECT sum(m.cpr * (1 + m.modifier) * m.sites_c / m.total_sites)
                                         FROM mix m WHERE m.scenario_id = p.scenario_id)
            ELSE p.cpr END
FROM cpr p

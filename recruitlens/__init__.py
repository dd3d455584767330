"""recruitlens: Spark jobs for clinical-trial recruitment marketing analytics.

The library turns raw recruitment tables (referral CRM extracts, change logs,
trial-system records, cost lines, landed ad-platform pages, web events and
audience files) into funnel counts, cost per referral, pacing scorecards,
profit and loss, forecasts, ad leaderboards, traffic extracts, reason reports,
audience profiles and site maps.

Every operator is a plain function over Spark DataFrames, so jobs compose with
``DataFrame.transform`` and stay lazy until a sink or an action runs them.
"""

from recruitlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]

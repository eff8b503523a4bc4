"""telcoflow: Spark-native processing of telecom usage, recharge and payment feeds.

The package turns raw rated-event (usage), top-up (recharge) and plan-purchase
(payment) feeds into analysis-ready tables: it checks required fields,
normalises values, enriches records with subscriber, location and product
dimensions, separates duplicates and rejects, and publishes detail tables,
control totals and revenue marts.  Everything is expressed with the DataFrame
API so Catalyst and adaptive execution choose the physical plan.
"""

from telcoflow.config import RunConfig

__all__ = ["RunConfig"]

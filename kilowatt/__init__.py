"""kilowatt: EV-charging demand and tariff analytics on Apache Spark.

The package cleans charging-session exports, aligns district telemetry into a
5-minute panel, reports on demand, utilisation and revenue, trains demand and
revenue models with Spark MLlib, picks a tariff per district and hour, scores
those tariffs with impact KPIs and learns a tariff policy across episodes.

Every job is a DataFrame-to-DataFrame function, so Catalyst sees whole plans
and the work scales with the cluster.
"""

from kilowatt.config import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

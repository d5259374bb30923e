"""kiln: a Spark-native medallion warehouse for CRM/ERP sales extracts.

Raw extracts land in bronze, are cleansed into silver and modelled into a gold
star schema (two dimensions and a sales fact), with data-quality checks and
analytic reports on top. Every step is a DataFrame transformation built from
Spark's own expressions, so Catalyst and the cluster do the heavy lifting.
"""

__version__ = "0.1.0"

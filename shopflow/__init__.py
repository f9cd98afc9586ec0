"""shopflow: a Spark-native star-schema and KPI engine for an online shop.

Raw exports (users, orders, order lines, products, stock units, distribution
centres and the click stream) are typed by the staging models, enriched by the
intermediate models and published as four dimensions and six facts.  KPI,
audit and data-quality jobs run on top.  Every step is a DataFrame plan, so
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"

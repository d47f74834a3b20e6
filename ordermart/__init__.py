"""ordermart: a Spark-native warehouse and analytics library for marketplace order data.

Raw order, item, payment, review, customer, product, seller and geolocation tables are
landed as dated snapshots, modelled as dimensions and facts, rolled up by day, person
and product, and turned into sales, payment, fulfilment, repurchase, retention and RFM
reports, with reconciliation gates and profiling audits between the layers.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
column expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

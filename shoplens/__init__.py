"""shoplens: e-commerce analytics and recommendation jobs on Spark.

From four raw shop tables (users, products, browses, purchases) the package
profiles and cleans the data, builds an order-grain wide feature table,
reports on categories, ordering hours and product tags, segments buyers by
recency, frequency and monetary value, ranks products by a heat score,
predicts order quantity with a random forest and recommends products by
user-based collaborative filtering.

Every operator is a DataFrame-in, DataFrame-out function; the ``plans``
package wires them into named jobs that take ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

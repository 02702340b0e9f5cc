"""Stock-coverage analytics for marketplace sellers, on Spark.

From a sales feed, listing (inventory) exports and the seller's product master, the package
computes daily run rate (DRR), days of coverage (DOC) and stock value, and reports which
products are out of stock, overstocked or not selling, with product and brand summaries,
data-quality audits, trends, approximate summaries and streaming variants.

``stockcover.functions`` holds column expressions, ``stockcover.operators`` reusable
DataFrame operators, ``stockcover.plans`` the reports as DataFrame transformations,
``stockcover.sources`` and ``stockcover.sinks`` reading and writing, ``stockcover.streaming``
the continuous jobs and ``stockcover.jobs`` ready-made jobs over a folder of export tables.
"""

__version__ = "0.1.0"

"""periodmart: load a layered warehouse one period at a time on Spark.

Layers: raw period deliveries (ODS) are folded into detail tables (DWD) by keyed
upsert or repeatable append, a wide business dimension is built from the latest
record per business, its type-2 history can be rewound and replayed, and daily
statistics are refreshed. Every step is a DataFrame transformation or a Spark
read or write.
"""

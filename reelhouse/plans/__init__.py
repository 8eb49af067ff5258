"""Jobs: each reads the input tables under a root folder and returns a DataFrame.

Every job here takes ``(spark, root, **parameters)``; parameters have defaults,
so ``job(spark, root)`` runs it over the whole tables.
"""

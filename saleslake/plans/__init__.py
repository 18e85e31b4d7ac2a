"""Jobs: the load pipelines, the report and the analyses built on the same cleaning rules.

* ``cleaning`` - bronze to silver to gold as transformations (and the same rules in SQL).
* ``pipelines`` - file loads into bronze/silver/gold tables, the report, the daily chain.
* ``reports`` - the TV report, its ranking and variants.
* ``analytics``, ``customers``, ``quality``, ``approximate``, ``identity``, ``baskets``,
  ``corrections``, ``models`` - jobs over the landed feeds, each with a ``(spark, feeds_dir)`` form.
"""

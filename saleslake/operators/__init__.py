"""Reusable DataFrame operators.

* ``merge`` - upsert, NULL filling and the ambiguous-match check (MERGE semantics).
* ``joins`` - salted joins for hot keys, NULL-key rows kept out of one partition.
* ``ranking`` - exact ranks from distinct values cut into ranges.
* ``sequence`` - previous or next row of the same key via a range sort.
* ``sketches`` - Theta distinct counts, quantiles, heavy hitters, Bernoulli samples.
* ``graph`` - connected components by min-label propagation.
* ``itemsets`` - frequent item sets of up to three items.
"""

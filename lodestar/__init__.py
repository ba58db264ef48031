"""lodestar: Spark jobs for business listings and country development indicators.

Two families of work live here:

* places -- normalise crawled listings, clean them, derive each place's
  category from its category list and rank places within their category;
* indicators -- land a paged indicator API, flatten and filter observations,
  join them to a human development index by country and year and derive
  ratios and levels for reporting.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so Catalyst plans, prunes and pushes down the whole
flow.  Sources and sinks are the only functions that touch storage.
"""

__version__ = "0.1.0"

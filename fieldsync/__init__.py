"""fieldsync: keep an ERP and a field-sales system in step with Spark.

Three kinds of jobs live here:

* change capture (``plans.capture``): ERP row changes become a de-duplicated
  queue of dirty business keys per outbound feed;
* outbound feeds (``plans.feeds``, ``plans.export``): nested documents are
  rebuilt for dirty keys from current tables and published as XML batches;
* inbound processing (``plans.inbound``): XML messages from the field are
  parsed, validated, applied and acknowledged.

Every job is a function from DataFrames (or a table folder) to a DataFrame,
so Catalyst plans the whole pipeline and nothing passes through the driver.
"""

__version__ = "0.1.0"

"""ownerlens: Spark-native scoring and screening of insider-ownership filings.

The package reads the three tables of a quarterly Form 3/4/5 data set
(filings, reporting owners and non-derivative transactions), or the raw ZIP
archives they arrive in, and turns them into one scored row per owner and
company.  Every step is a DataFrame transformation that Catalyst plans and
Spark executes; nothing is collected to the driver except bounded summaries
(a handful of quantile cut points and counts).

Layout:

* ``ownerlens.functions`` - Column -> Column rules (parsing, naming, classifiers,
  score arithmetic).
* ``ownerlens.sources`` - declared-schema table readers, the ZIP archive
  decoder, and CSV sinks.
* ``ownerlens.operators`` - DataFrame -> DataFrame operators (joins, rollup,
  exact percentiles, scoring, screening, reports).
* ``ownerlens.plans`` - complete jobs that take a SparkSession and a tables
  directory and return a DataFrame.
* ``ownerlens.streaming`` - Structured Streaming versions of the feeds.

The score is a research aid reflecting visible public-equity activity only.
It is not a net-worth estimate and must not be used for credit, housing,
employment, insurance or eligibility decisions.
"""

__version__ = "0.1.0"

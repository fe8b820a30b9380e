"""Population exposure to indoor radon, estimated from building-level readings with Spark.

The package is a set of functions that take and return lazy Spark DataFrames:

* ``sources``   - readers for the parquet tables and the CSV exports (and the
  preparation steps that cut raw exports down to the needed columns);
* ``functions`` - column expressions: the eligibility rules, canton codes,
  storey parsing, base-10 logs, half-up rounding, the normal quantile;
* ``operators`` - the relational building blocks (remediation flag, floor
  correction, building / town / population-weighted means, distribution
  fits, data-quality profiles, merge-chain resolution);
* ``plans``     - the weighted-mean estimators and the rule audits, composed from the operators;
* ``streaming`` - the same estimators kept current over a streamed register;
* ``jobs``      - one ready-to-run job per result, taking a session and a data folder;
* ``sql``       - reference SQL stating what each job returns, used by the tests.
"""

__version__ = "0.1.0"

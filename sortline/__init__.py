"""sortline: preparing, profiling and classifying dirty labelled measurement
tables as Spark jobs.

The package is organised by role:

* ``sources``   reading and validating the landed tables,
* ``functions`` column expressions (text repair, hashed randomness, statistics),
* ``operators`` DataFrame-in, DataFrame-out steps (cleaning, splits, features,
  profiling, models, evaluation, noise, logs and result documents),
* ``plans``     end-to-end jobs over a folder of tables, one function per job,
* ``streaming`` the incremental versions of the landing and logging jobs.
"""

__version__ = "0.1.0"

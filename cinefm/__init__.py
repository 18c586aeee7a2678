"""cinefm: a factorization-machine movie recommender on Spark DataFrames.

The package turns a rating log and a movie catalog into sparse training
examples, trains and incrementally updates factorization machines by sharded
AdaGrad, evaluates them, and produces per-user recommendation lists with a
seen-item filter and a cold-start fallback. Every job is a DataFrame plan;
Python runs only inside Arrow-batched tasks where a step is sequential.
"""

__version__ = "0.1.0"

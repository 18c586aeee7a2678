"""DataFrame operators of the recommender.

``features``: feature lists, examples and their validation.
``ingest``: rating submissions to log rows, accounts and rejects.
``scoring``: factorization-machine scores and gradients.
``metrics``: squared error, log loss, ROC area and average precision.
``recommend``: candidates, per-user top k, seen filter and seeded draw.
``serving``: page routing, display draws, cards, history and titles.
``training``: model init and growth, sharded AdaGrad and averaging.
``monitoring``: list coverage of the catalog and the daily rating profile.
``common``: checked broadcasts and gap-free distributed numbering.
"""

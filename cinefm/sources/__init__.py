"""Reading and writing the recommender's tables.

``tables`` declares the schema of every stored table and reads them without
inference. ``model_store`` publishes models as committed versions and
converts the flat two-array layout. ``rating_log`` appends rating batches
idempotently by batch id.
"""

"""Train, tune, evaluate and publish the MLlib models that forecast parking lot availability."""

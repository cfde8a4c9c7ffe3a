"""Car park feeds, tariffs, forecasts and recommendations as Apache Spark jobs."""

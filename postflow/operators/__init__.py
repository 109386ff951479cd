"""DataFrame -> DataFrame jobs: corpus handling, vocabulary and term counts,
feature selection, scoring and evaluation, the classifier pipeline, status
ingestion, feed analytics and result-file profiling."""

SELECT * FROM search_metrics_load

"""Models trained on warehouse tables using MLlib or plain aggregations. All are trained without sampling."""

"""Models trained on the silver tables: forecasts, expected views, video categories and channel segments."""

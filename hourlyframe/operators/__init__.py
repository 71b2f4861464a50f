"""DataFrame-to-DataFrame operators over hourly series and landed documents."""

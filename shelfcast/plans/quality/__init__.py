"""Reports on data quality issues in deliveries and their impact on the sales figures."""

"""Analytics for churn rates, retention and revenue impact."""

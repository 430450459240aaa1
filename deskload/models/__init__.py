"""Spark ML models trained on ticket data. Each predictive model reports evaluation metrics on held-out weeks."""

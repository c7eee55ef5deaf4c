"""Models trained on traffic data and analyst-labelled sessions."""

"""Silver and Gold models, their refresh strategies, and the reports built on them."""

"""Payment fraud detection using rules, account graph analysis and ML models."""

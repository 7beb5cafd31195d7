"""Sentiment classification of review text as negative, neutral or positive."""

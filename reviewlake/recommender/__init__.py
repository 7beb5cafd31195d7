"""Collaborative filtering with one model per product category. A table may hold the models of several categories."""

"""Readers and writers for the raw archive, the lake table, CSV extracts and the state that makes jobs restartable."""

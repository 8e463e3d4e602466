"""Distributed classifiers over an ``array<double>`` feature column and integer class codes."""

"""Prepare text corpora for training language models. See README.md in this folder."""

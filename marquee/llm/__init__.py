"""Preparing text corpora for language-model training: filters, duplicate
removal, mixing, packing and the scans for personal data and licences."""

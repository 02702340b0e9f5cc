"""Operators for preparing text corpora for language-model training; nothing else imports them."""

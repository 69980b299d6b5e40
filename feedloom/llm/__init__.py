"""Operators that prepare text collections for language-model training, each a Spark job over whole tables."""

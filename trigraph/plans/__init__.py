"""Query patterns that bound resource usage: materialized intermediates, size-checked broadcasts and salted joins."""

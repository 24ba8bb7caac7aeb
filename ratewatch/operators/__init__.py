"""DataFrame-to-DataFrame operators: decoding, detection, the lookup, the
history, listing episodes and feed audits."""

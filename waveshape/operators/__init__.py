"""DataFrame operators: frames, codebooks, samples, series, topics and observations."""

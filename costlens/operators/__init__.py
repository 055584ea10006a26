"""DataFrame -> DataFrame transformations: prices, facts, peers, detection, hierarchy, review."""

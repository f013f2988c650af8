"""DataFrame -> DataFrame operators: flat events, marts, funnels, segments, checks, trends."""

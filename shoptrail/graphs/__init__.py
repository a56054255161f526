"""Graph analytics on clickstream data: identity resolution and browsing paths."""

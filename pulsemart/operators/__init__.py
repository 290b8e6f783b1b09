"""DataFrame-to-DataFrame operators: marts, profiles, dimensions, baselines, rules, checks."""

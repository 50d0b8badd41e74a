"""DataFrame-to-DataFrame operators: parsing, normalising, features, history, rules, scoring, alerts, model."""

"""Reports and audits as pure DataFrame transformations."""

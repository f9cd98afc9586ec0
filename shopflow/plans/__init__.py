"""Model plans: staging, intermediate, dimensions, facts, KPIs, audits and checks."""

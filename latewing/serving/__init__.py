"""Trip request serving: validation, scoring, explanations, and audits of the serving logs."""

"""cohortly: product analytics on Spark.

Cleans raw users, events, payments and experiment enrolments; groups events
into sessions; and computes funnels, weekly retention, lifetime value and A/B
results, with data checks that return the offending rows.
"""

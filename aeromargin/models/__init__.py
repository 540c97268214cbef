"""Models that estimate parameters and make predictions from the fact tables.

All passes over the data run in Spark. Only a few coefficients per model are collected.
"""

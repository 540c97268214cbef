"""Parse source CSV files, each with its own header, into typed rows.

``vocabulary`` lists the known column names, ``layouts`` parses the headers, ``lines`` validates
every line, and ``loads`` casts each feed's valid lines to typed columns.
"""

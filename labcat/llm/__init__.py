"""Operations on text corpora: finding repeats, near copies, secrets and
licences, scoring quality, filtering addresses, tokenising and searching.

Every operator takes DataFrames and column names and returns a DataFrame.
``queries`` holds the jobs that run them over a folder of corpus tables.
"""

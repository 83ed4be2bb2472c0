"""Analytics plans over shop events; each function takes and returns DataFrames."""

"""The jobs of the forecasting workflow, one function per report or step.

Each takes the Spark session and the folder of the input tables (plus
run parameters) and returns a lazy DataFrame; jobs that write (appends,
merges, streams) do so before returning what they wrote.
"""

"""DataFrame-in, DataFrame-out jobs of the bank.

Every operator takes the tables it reads as DataFrames and returns DataFrames;
none reads or writes files. ``vaultframe.plans`` wires them to table folders.
"""

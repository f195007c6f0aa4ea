"""DataFrame-to-DataFrame operators, parameterised by column.

They are designed for skewed tables, where one key may hold a third of all rows: each operator either aggregates
before the shuffle, or detects hot keys and distributes them across many tasks.
"""

"""Individual transformation steps of the recurring reports, each applied to a whole table.

Use these views to debug a published metric: each shows one rule, with its input next to its
result. They also serve as usage examples for the expressions and operators.
"""

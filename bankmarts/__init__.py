"""Retail-bank marts on Spark: customer 360, package performance and monthly flows.

Transforms live in :mod:`bankmarts.operators`, business rules and date
arithmetic in :mod:`bankmarts.functions`, readers and writers in
:mod:`bankmarts.sources`, refresh jobs and runnable entry points in
:mod:`bankmarts.plans`, and the streaming variants in
:mod:`bankmarts.streaming`.
"""

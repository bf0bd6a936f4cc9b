"""Business logic as DataFrame transformations, with one package per domain.

Each package has a ``queries`` module whose functions take ``(spark, data_dir)``, and a ``sql``
directory with equivalent reference queries used by the tests.
"""

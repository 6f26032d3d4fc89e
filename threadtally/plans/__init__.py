"""The batch jobs and reports.

Each is a function of a session and a data folder (see ``sources.inputs``) that returns a
DataFrame. Those that write also take a ``Warehouse``; without one they make a trial run in
scratch space. A ``.sql`` file of the same name beside the code states the result in DuckDB's SQL,
and the tests compare the two.
"""

"""Every table of the study as one call that starts from a folder of source tables.

Each function takes the session and ``source_dir``, and where they matter the study's ``config`` and
an ``output_dir``. A function that stores tables uses scratch space if it is given no output folder.
Once a function has returned, only the working tables that its result reads are left there.
The ``.sql`` file of the same name states what the function returns; see `specifications`.
"""

"""Academy jobs as functions over an :class:`~lectern.academy.Academy` bundle.

* :mod:`~lectern.operators.reports`: dashboard reports, search and lookups.
* :mod:`~lectern.operators.integrity`: the schema's constraints as data-quality checks.
* :mod:`~lectern.operators.ids`: consecutive id assignment without a single-task window.
* :mod:`~lectern.operators.writes`: batch registration, grade updates and deletes.
* :mod:`~lectern.operators.generate`: seeded, partition-independent test data.
* :mod:`~lectern.operators.approx`: approximate distinct student counts.
"""

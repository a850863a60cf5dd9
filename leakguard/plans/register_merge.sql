-- depends: exception_identity
-- From an empty target, the merged table equals the exception identities.
SELECT * FROM exception_identity

"""Operations that turn raw documents and web pages into training data.

Every module holds one operation with its own general interface and, at the
end, the job over a folder of tables that applies it with production
parameters. Nothing else in the library imports this package.
"""

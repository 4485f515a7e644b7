"""pricewise: Spark jobs for the negotiated prices that hospitals publish.

The library reads published price files in their differing layouts, conforms
them to one canonical price table, cleans and profiles it, and answers
comparison questions over it: what each hospital and insurer charges on
average, how prices spread by region, which hospital is cheapest for a
treatment, and which offers match a procedure code or keyword.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column), so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"

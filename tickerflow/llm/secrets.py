"""Secret scan: fixed patterns plus strings that a primed compressor can't predict."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import in_small_batches, making_room

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words that go with a credential, and how far before and behind them one is looked for.
SENSITIVE = re.compile(r"(?i:passw|pwd|passphrase|secret|token|api_?key|access_?key|private_?key|credential|bearer"
                       r"|authorization|signature|client_?id)", re.ASCII)
REACH = 80
# Up to white space, a quote, or another script, whose letters take several bytes each. Brackets
# and marks that surround a string are no part of it.
RUN = re.compile(r"[!#-&(-_a-~]+")
MARKS_BEFORE, MARKS_BEHIND = "=:,;.([{<>)]}", ",;:.([{<>)]}"
LONG, SHORT = 11, 8  # letters alone are measured from the first length on, mixed with digits or signs from the second
MIXED = re.compile(r"[A-Za-z].*[^A-Za-z]|[^A-Za-z].*[A-Za-z]")
# Long plain words, and what code around credentials usually says; the compressor knows them beforehand.
IDENTIFIERS = """
straightforward responsibilities responsibility administrator administration administrative infrastructure
internationally recommendations recommended unfortunately understanding misunderstood particularly circumstances
extraordinary relationships approximately knowledgeable photographer establishment refrigerator championship
neighbourhood neighborhood vulnerabilities vulnerability cryptographically cryptographic implementations implemented
documentation documented possibilities thoughtfulness communications communicate organizations organisation
characteristics representatives representation requirements environmental developments development governments
independently automatically significantly immediately consequently nevertheless alternatively respectively
successfully additionally traditionally professionals opportunities opportunity considerations considerable
contributions distribution distributed constructions instructions introduction transactions transformation
concentration demonstrations investigation investigators interpretation interesting corresponding manufacturing
entertainment disappointment announcements arrangements improvements measurements advertisement accomplishments
acknowledgement consciousness effectiveness comprehensive controversial revolutionary contemporary sophisticated
uncomfortable unbelievable incompatible compatibility availability accessibility sustainability capabilities
technologies psychological philosophical mathematical statistical theoretical geographical grandchildren
simultaneously enthusiastically overwhelmingly encyclopedia temperatures architecture agricultural kindergarten
subscription prescription encryption decryption verification identification notifications specifications
applications classification certification modifications qualifications initialization serialization synchronization
expression exceptions parameters arguments delimiters separators characters whitespace punctuation
installation performance distinction essentially versatility pre-processing thread-safe user-defined log-likelihood
production development-status stable license homepage repository maintainer changelog tutorial reference manual
international association application generation information education population situation operation position
condition section question direction collection connection protection production selection attention intention
something everything anything nothing sometimes somewhere everywhere themselves ourselves yourself himself herself
different important government president community university department management experience knowledge language
business customers employees companies countries children students teachers members friends families personal
political financial economic commercial industrial technical practical physical medical historical national original
building working looking thinking following including according beginning happening learning training planning
because through without another between against thought brought together whether although however therefore
self.assertEqual( self.assertTrue( self.assertRaises( self.assertIn( unittest.TestCase test_invalid_ isinstance(
hasattr( getattr( setattr( len( str( int( list( dict( range( print( open( join( split( strip( encode( decode( append(
format( replace( startswith( endswith( os.path.join( os.getenv( re.compile( json.loads( json.dumps( base64.b64encode(
base64.b64decode( base64.urlsafe_b64encode( hashlib.sha256( hexdigest( @classmethod @staticmethod @property @override
super().__init__( __name__ __main__ threading.Thread( logging.getLogger( subprocess.run( datetime.now( time.sleep(
StringIO( BytesIO( readline( readlines( read( write( close( filename= encoding= errors= timeout= default= required=
source_address address hostname= port= path= type= name= value= index number count length size start end offset
buffer stream bytes string text content body message parser tokenizer tokenize tokens_expected expected_result actual
callback listener controller component template context object instance module package library framework interface
new_user current_user is_valid has_next next_page max_length min_length batch_size add_special_tokens from_pretrained
if (req.body.params.query.headers.get( res.status(200).json({ console.log( document.getElementById( addEventListener(
const let var await async require( module.exports Object.keys( Array.isArray( Promise.resolve( JSON.stringify(
public static void main(String[] args) System.out.println( new ArrayList<>() throws IOException @Override @Autowired
https://github.com/ https://docs. https://en.wikipedia.org/wiki/ https://developer. http://localhost:8080/ /usr/local/bin/
/api/v1/users /index.html /etc/ssl/certs mailto: @gmail.com @example.org README.md requirements.txt text/html text/plain
application/json application/x-www-form-urlencoded Content-Type: Accept-Encoding User-Agent charset=utf-8 x86_64/aarch64
PASSWORD SECRET TOKEN API_KEY ACCESS_KEY CLIENT_ID DATABASE_URL ENCODING PATTERN COMMENT WHITESPACE CONFIGURATION
DEFAULT_VALUE MAX_LENGTH MIN_SIZE EXTRA_ERROR INVALID_REQUEST UNAUTHORIZED FORBIDDEN SELECT INSERT UPDATE WHERE
password passwd passphrase secret token api_key apikey access_key private_key public_key client_id client_secret
credential credentials authorization authentication authenticate bearer signature certificate session cookie header
username user_name account database connection connection_string hostname endpoint environment variable config
configuration settings properties default example placeholder changeme your_password_here your_token_here
import from return function def class const static final string String public private protected void null None true
false self this request response client server manager service handler factory provider builder register validate
get_secret getPassword setPassword getToken refresh_token access_token id_token token_type expires_in secret_manager
os.environ process.env System.getenv http:// https:// www. .com .org .net .json .yaml .html .example.com
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 xxxxxxxxxxxxxxxx 0000000000000000
"""
SURROUNDINGS = 240


@cache
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that a string adds to its surroundings, for each of its characters.

    The surroundings are the text before and after it, and the identifiers
    above prime the compressor. Prose and repeated strings stay well below 0.5;
    random strings lie near the entropy of their alphabet or above.
    """
    around = text[max(0, start - SURROUNDINGS):start] + "\n" + text[end:end + SURROUNDINGS] + "\n"
    size = lambda s: len(_compressor().compress(s.encode("utf-8", "surrogatepass")))
    return (size(around + text[start:end]) - size(around)) / (end - start)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings near a sensitive word, each once and in order; time grows with the text's length alone.

    Behind the word, a string may begin at once, as in an assignment. Before it,
    only whole strings count, not the beginning of a name that holds the word.
    """
    done = 0
    for word in SENSITIVE.finditer(text):
        for first, last in ((word.start() - REACH, word.start()), (word.end(), word.end() + REACH)):
            at = max(first, done)
            while first < word.start() and at > done and RUN.match(text, at - 1, at):  # a string cut in two
                at -= 1
            while at < last and (found := RUN.search(text, at, last)):
                start, end = found.start(), RUN.match(text, found.start()).end()
                if start < word.start() <= end:
                    break
                at = done = end
                string = text[start:end]
                start += len(string) - len(string.lstrip(MARKS_BEFORE))
                end -= len(string) - len(string.rstrip(MARKS_BEHIND))
                if end - start >= LONG or end - start >= SHORT and MIXED.search(text, start, end):
                    yield start, end
        done = max(done, word.end())


def secret_spans(text: str | None, least_novelty: float = 0.6) -> list[dict]:
    """All spans of one text, by start and then kind; offsets count characters, the end is exclusive."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]

    covered = merged((start, end) for _, start, end in found)
    spans = [(kind, start, end, novelty(text, start, end)) for kind, start, end in found]
    starts = [start for start, _ in covered]
    for start, end in candidates(text):
        known = bisect_right(starts, start) - 1
        if known >= 0 and end <= covered[known][1]:
            continue
        if (value := novelty(text, start, end)) >= least_novelty:
            spans.append(("novel", start, end, value))
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": a, "end": b, "novelty": v} for k, a, b, v in spans]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, the spans of each whole text.

    A span is ``kind, start, end, novelty``. ``assign``, ``access`` and ``hex``
    follow fixed patterns and are always reported. ``novel`` are further strings
    near a word such as "token", before or behind it, whose ``novelty`` is high. A null or
    empty text has no spans. A column ``secrets`` of ``docs`` is returned as ``secrets_given``.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,novelty:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(secret_spans, na_action=None)

    return making_room(in_small_batches(docs), "secrets").withColumn("secrets", spans("text"))


def redact(text: str | None, mask: str) -> str | None:
    if not text:
        return text
    kept, done = [], 0
    for span in secret_spans(text):
        if span["end"] <= done:
            continue
        kept += [text[done:span["start"]], mask] if span["start"] >= done else []
        done = span["end"]
    return "".join(kept) + text[done:]


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mask``; all rows and columns stay."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: redact(text, mask), na_action=None)

    return in_small_batches(docs).withColumn("text", redacted("text"))
